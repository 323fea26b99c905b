"""Lightweight NumPy decoders that the readers in `gridclime.sources` run on the executors."""
