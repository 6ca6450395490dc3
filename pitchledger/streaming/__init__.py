"""Structured Streaming jobs that keep stored tables up to date as files and messages arrive.

No job uses a watermark, because results and corrections can arrive years late and must still be
applied. Output is independent of arrival order, batch boundaries, redeliveries and restarts.
"""
