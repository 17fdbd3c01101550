"""Streaming updates to the warehouse and its aggregates as invoices and invoice lines arrive.

As in the batch loads, rows are deduplicated by key and never by event time. There is no
watermark: a line may be redelivered years later, and a future-dated invoice must not cause normal
ones to be treated as late data.
"""
