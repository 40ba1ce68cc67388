{{dictionaries}}
