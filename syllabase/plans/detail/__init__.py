"""Detail layer: current staging rows normalised into dimension, entity and bridge tables."""
