"""DataFrame-to-DataFrame operators of the tick pipeline. None does I/O."""
