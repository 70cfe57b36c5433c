"""Single-step store operators: reports, inserts, updates, deletes, audits and sketches."""
