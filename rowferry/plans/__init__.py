"""Ready-made jobs on the film-hire database.

Each is a function of a session and the folder holding the tables. Those that write take an optional
``output`` folder as well; giving the same one again after a stop finishes the run.
"""
