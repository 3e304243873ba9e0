"""Structured Streaming jobs that update reports and tables as files arrive.

Sensor events can arrive hours late and console responses can be late or duplicated, so no job sets
a watermark. Late data is never dropped, and results don't depend on order, batching or restarts.
"""
