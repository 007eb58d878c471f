"""DataFrame-to-DataFrame operators: reports, geo, tagging, profiles, graphs."""
