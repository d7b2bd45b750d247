"""DataFrame operators: keys, lookups, modelling steps, audits and checks."""
