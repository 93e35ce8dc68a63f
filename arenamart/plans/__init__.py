"""Jobs that build the fact tables and refresh them on a schedule."""
