"""Readers and writers: tables, landed feeds and topic logs (files or Kafka)."""
