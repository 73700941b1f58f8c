"""Compositions of operators into the de-identification chain and the jobs
built on it."""
