{{summary}}
