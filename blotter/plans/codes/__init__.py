"""Modus operandi code analysis: the code dictionary, weapon codes and co-occurrence."""
