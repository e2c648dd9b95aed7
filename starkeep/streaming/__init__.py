"""Structured Streaming versions of the batch loads.

These jobs accept arbitrarily late data, so there is no watermark to bound a state store. Each job keeps
its state in tables instead and publishes them atomically after every micro-batch. Checking each batch
against that state makes processing idempotent, both for duplicate rows and for batches replayed after a crash.
"""
