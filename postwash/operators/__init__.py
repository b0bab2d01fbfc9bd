"""DataFrame -> DataFrame transforms, usable on batches and (unless noted) streams."""
