"""Publishing and consuming JSON trip messages with Structured Streaming.

A topic is either a Kafka topic or, offline, a folder of files: JSON lines
written by the publisher, or Parquet files of (msg_partition, msg_offset,
msg_ts, value) rows as a topic is read back. Consumers keep their progress in
a checkpoint folder per consumer name, so a stopped consumer resumes where it
stopped and each message is delivered once.
"""
