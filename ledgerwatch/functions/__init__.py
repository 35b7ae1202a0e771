"""Column expressions shared by the jobs: calendar bounds, codes and money."""
