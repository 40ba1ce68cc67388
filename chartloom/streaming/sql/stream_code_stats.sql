{{code_stats observations}}
