"""Whole jobs: each takes a session and a data folder, reads the input tables it needs,
writes the outputs the job is responsible for, and returns its result as a DataFrame."""
