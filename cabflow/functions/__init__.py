"""Column expressions: payment codes, trip keys, base ids and message codecs."""
