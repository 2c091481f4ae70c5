"""Readers: landed feed tables (batch and file stream), Kafka topics, stored tables and CSV results."""
