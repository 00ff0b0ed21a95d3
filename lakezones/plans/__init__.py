"""Jobs and reports: each builds one DataFrame plan from the lake's tables or zones."""
