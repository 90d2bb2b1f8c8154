"""Readers and writers: feed tables, topic folders or Kafka, the archive and the lake."""
