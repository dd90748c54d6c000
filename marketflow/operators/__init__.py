"""Lazy ``DataFrame -> DataFrame`` operators for bars, returns, symbols and ticks."""
