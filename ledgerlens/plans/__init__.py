"""Models and jobs: staging, marts, checks, reports and the build pipeline."""
