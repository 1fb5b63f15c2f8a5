"""Jobs that compose the operators to build and maintain the warehouse."""
