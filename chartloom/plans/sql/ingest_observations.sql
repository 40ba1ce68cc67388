{{accepted_observations}}
