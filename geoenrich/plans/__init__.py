"""Jobs built from the operators: reports, named jobs and the end-to-end run."""
