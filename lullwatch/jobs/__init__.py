"""Batch jobs that write data: publishing, table maintenance, backfills and redelivery."""
