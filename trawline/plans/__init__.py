"""Query plan patterns shared by the operators, designed so that no hot key ends up in a single task."""
