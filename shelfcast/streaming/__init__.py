"""Structured Streaming jobs. Each processes all available input, then returns its output table.

Rerunning a job with the same `out` resumes from its checkpoint. No job uses a watermark: order lines
may arrive months late and must still be included, so state is retained for every output key.
"""
