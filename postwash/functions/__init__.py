"""Column expressions: codecs, text rules, times, ids, language and sentiment.

Everything here builds JVM-side expressions (no Python UDFs), so it stays
inside whole-stage code generation and works on streams unchanged.
"""
