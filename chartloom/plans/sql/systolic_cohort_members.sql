{{cohort observations}}
