"""Load feed data and literal rows into the warehouse."""
