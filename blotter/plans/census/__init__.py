"""Income and population per ZIP code, and how they relate to crime."""
