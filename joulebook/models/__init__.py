"""Models that predict energy use intensity, and their cross-validation."""
