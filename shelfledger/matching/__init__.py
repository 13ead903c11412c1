"""Product key quality audits and entity resolution."""
