"""Pay rounds and subsequent outcomes: the cohort, and reports that do not require a risk model."""
