"""DataFrame operators over keyed feeds; each takes and returns a DataFrame."""
