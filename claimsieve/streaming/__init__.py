"""Structured Streaming jobs, with the same calling convention as the batch jobs in ``claimsieve.plans``.

Each job reads a table as a file stream and stores its output and checkpoint in one folder under
``out_dir``. Restarting a job with the same ``out_dir`` resumes from that checkpoint.

Late data is always processed, so no watermark could ever evict state. State is therefore kept in
tables on shared storage instead of in the executors' state stores.
"""
