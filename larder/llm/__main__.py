from larder import cli
from larder.llm import jobs

if __name__ == "__main__":
    cli.main(available=cli.get_module_jobs(jobs))
