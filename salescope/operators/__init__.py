"""Table-level operators: lazy DataFrame -> DataFrame functions that compose with
``DataFrame.transform``."""
