"""Streaming intake of the arrest feed."""
