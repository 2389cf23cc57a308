"""Structured Streaming jobs over uploads as they arrive.

Uploads land as files in a folder, one or more per upload, in upload order; the stream
reads them with the declared invoice schema. Progress and aggregation state live in the
query's checkpoint folder, so a stopped job resumes after the last committed batch.
Writes from ``foreachBatch`` go to a folder per batch id and replace it on a retry, so a
batch that is re-run after a failure never doubles its rows.
"""
