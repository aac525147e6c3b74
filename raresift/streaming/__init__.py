"""Streaming jobs that incrementally update results as call and count files arrive."""
