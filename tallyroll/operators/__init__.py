"""DataFrame-in, DataFrame-out operators: loaders, the payroll run, merges,
reports, audits and analytics. None reads or writes storage."""
