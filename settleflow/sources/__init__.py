"""Readers and writers: table snapshots, append-only logs and Kafka-shaped topics."""
