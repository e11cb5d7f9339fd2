"""Generic DataFrame operators: snapshot comparison, reshaping, keyed selection."""
