"""Jobs composed from the operators.  Each public query function takes a session and
the folder of the source tables and returns a lazy DataFrame."""
