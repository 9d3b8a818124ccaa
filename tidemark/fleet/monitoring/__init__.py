"""Load monitoring: backlogs, audits and late-arriving data."""
