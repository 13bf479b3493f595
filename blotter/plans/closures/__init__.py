"""Case closure counts and time to closure by precinct."""
