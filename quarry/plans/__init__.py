"""The two warehouse models, their audits, reports and builds."""
