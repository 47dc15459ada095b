"""Batch jobs that move data between a lake's topics, zones and serving stores."""
