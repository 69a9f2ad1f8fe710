"""Graph analysis of officers linked by shared incidents, and of incidents linked by shared subjects."""
