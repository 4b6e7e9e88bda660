"""Restartable jobs that read a source, transform it and store the result in a lake."""
