"""DataFrame -> DataFrame operators: cleaning, ordering, star building, checks, profiles, KPIs."""
