"""Structured Streaming jobs that update warehouse tables as polled record states arrive.

Late data is never dropped, so none of these jobs sets an event-time watermark. Results do not
depend on arrival order, micro-batch boundaries or restarts.
"""
