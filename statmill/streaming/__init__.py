"""Streaming jobs that incrementally update output tables as new input files arrive.

No job uses a watermark to drop late data, because rows can arrive weeks late and must not be lost.
A job restarted with the same `output_dir` resumes from its checkpoint without double-counting.
"""
