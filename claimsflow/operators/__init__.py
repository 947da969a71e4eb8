"""DataFrame -> DataFrame operators: cleaning, reports, profiles and checks."""
