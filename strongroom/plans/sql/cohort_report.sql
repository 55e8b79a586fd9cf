{{cohort_report}}
