"""Live tables maintained by Structured Streaming.

Each stores its checkpoint and tables under one output folder, and processes every input file
exactly once, even across restarts. Results do not depend on arrival order or batch size.
"""
