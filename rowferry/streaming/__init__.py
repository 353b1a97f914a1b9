"""Streaming pushes and pulls that process lines and requests as they arrive.

Late data is never dropped, so there are no watermarks. Results do not depend on arrival order,
micro-batch boundaries, redelivery or restarts.
"""
