"""tallyroll: pay and attendance analytics on Spark.

From raw feeds of departments, employees, salary structures, daily attendance
and ledger postings, the library validates and loads the tables, runs the
monthly payroll in exact decimals (allowances, flat-band tax, provident fund,
lateness and absence deductions, attendance holds), applies corrections and
adjustments, ingests feeds with Structured Streaming, and reports on pay,
tax and attendance. Every job is a DataFrame plan of Spark built-ins.
"""

__version__ = "0.1.0"
