"""Slot lottery modeling and offline detection over the stake history."""
