"""Readers and writers: stored tables, tick JSON, Kafka frames and the landing zone."""
