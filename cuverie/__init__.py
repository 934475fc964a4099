"""Spark jobs that collect, clean, resolve and analyse a wine catalogue scraped from web shops."""
