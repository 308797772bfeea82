"""Jobs: compositions of operators that read a data folder and return (and often write) results."""
