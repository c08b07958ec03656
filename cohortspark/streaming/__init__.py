"""Structured Streaming jobs that incrementally update stored tables from incoming files.

Rows can arrive years late and must still be counted, so no watermark is used to drop rows or evict
state. Each job persists its state in shared storage, alongside its output.
"""
